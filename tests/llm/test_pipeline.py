"""The corpus pipeline from documents to packed sequences, over a few made-up texts."""

import random

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "tu") for b in ("ra", "ne", "si", "do") for c in ("n", "l", "ta", "ve")]


def test_pipeline_removes_what_each_stage_finds(spark, scratch_dir):
    rng = random.Random(5)

    def sentence(n=60):
        return " ".join(rng.choices(WORDS, k=n))

    docs = {k: "\n".join(sentence(30) for _ in range(4)) for k in range(40)}
    item, repeated = sentence(20), sentence(12)
    docs[50] = docs[3].replace("\n", " ") + " end"  # the same words on one line
    docs[51] = f"{sentence()}\n{sentence(5)} {item} {sentence(5)}"
    docs[52], docs[53] = f"{repeated}\n{sentence(30)}", f"{sentence(30)}\n{repeated}"
    docs |= {k: f"{sentence(20)} you vile grobnik {sentence(20)}" for k in range(60, 90)}
    docs[91], docs[92] = None, ""
    rows = [(k, text, "xx", "made up", len(text or "")) for k, text in docs.items()]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(k, 1, int(k >= 60)) for k in docs if k < 40 or 60 <= k < 90]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, WORDS[0])], "item_id BIGINT, text STRING").write.parquet(f"{scratch_dir}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    left = {p.doc_id for p in pieces}
    assert left >= {*range(40), 52, 53} and not left & {50, 51, *range(60, 90)}
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    assert tokens[53] < tokens[52]  # the line that an earlier document has is gone
    assert all(sum(p.length for p in pieces if p.doc_id == k) == n for k, n in tokens.items())
