"""Reports over the fleet's telemetry, history and catalog exports."""
