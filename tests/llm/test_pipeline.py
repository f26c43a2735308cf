"""The stages one after the other on the small and the odd documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, odd_dir):
    docs = corpus_pipeline.queries.read(spark, odd_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, odd_dir), name)
        after = docs.count()
        assert docs.columns == columns and 0 < after <= before, name
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == before


def test_repeated_rows_and_missing_ids(spark, odd_dir):
    # Made-up documents and credentials: near copies with repeated and missing ids, and junk without an id.
    text = " ".join(f"word{i} stands here" for i in range(60))
    rows = [(1, text), (1, text), (2, text + " too"), (None, text), (None, "# $ % " * 40), (None, "DB_PASSWORD=hunter2"), (3, "another text"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "site.example/a", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")

    def left(stage):
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, odd_dir).collect()), key=str)

    assert left(corpus_pipeline.drop_near_duplicates) == sorted([rows[0], *rows[4:]], key=str)
    assert left(corpus_pipeline.redact_secrets) == sorted([*rows[:5], (None, "DB_PASSWORD=[secret]"), *rows[6:]], key=str)
    assert rows[4] not in left(corpus_pipeline.apply_quality_rules)


def test_empty_tables_and_clashing_columns(spark, odd_dir):
    docs = corpus_pipeline.queries.read(spark, odd_dir, "documents")
    clashing = docs.limit(60).selectExpr("*", "doc_id as row_key", "'mine' as document", "7 as n_words", "0.5 as score")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), odd_dir).count() == 0, name
        found = stage(spark, clashing, odd_dir)
        assert found.columns == clashing.columns, name
        assert {(r.document, r.n_words, r.row_key == r.doc_id) for r in found.collect()} <= {("mine", 7, True), ("mine", 7, None)}, name


def shuffled_bytes(node) -> int:
    """Bytes that the shuffles of a plan have moved."""
    own = node.metrics().get("dataSize").get().value() if node.nodeName() == "Exchange" else 0
    return own + sum(shuffled_bytes(node.children().apply(k)) for k in range(node.children().size()))


def test_unique_documents_stay_in_place(spark):
    # Made-up documents: two copies among many long texts without a common phrase.
    texts = [" ".join(f"word{i * 1000 + k}" for k in range(300)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "en", "site.example/a", len(t)) for i, t in enumerate([*texts, *texts[:2]])], "doc_id long, text string, lang string, source string, n_chars long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the copies were many
        left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert sorted(r.doc_id for r in left.collect()) == list(range(200))
        assert shuffled_bytes(left._jdf.queryExecution().executedPlan()) < sum(map(len, texts)) / 10
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
