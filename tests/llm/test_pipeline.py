from __future__ import annotations

from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import to_multiset
from twinsite.llm.documents import held_out
from twinsite.sources.tables import read_tables
from twinsite.workspace import materialize


def test_each_stage_drops_targeted_rows_and_keeps_clean_documents(spark, medium_tables):
    docs, labels_df, benchmark_df = read_tables(
        spark, medium_tables, "documents", "labels", "benchmark"
    )
    english_df = (
        docs.join(labels_df, "doc_id")
        .filter(~held_out())
        .filter("lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
    )
    toxic_doc, clean_doc = (
        english_df.filter(col("toxic") == label).filter("quality = 1").first()
        for label in (1, 0)
    )
    reversed_text = " ".join(reversed(clean_doc.text.split()))
    # Inject synthetic rows: one for each filter stage to drop, and one that must pass every stage.
    bad_row_by_stage = {
        "language_id": (10_001, "Это совсем другой язык и другие буквы"),
        "toxicity": (10_002, " ".join(reversed(toxic_doc.text.split()))),
        "near_dedup": (10_004, reversed_text.upper()),
        "decontamination": (
            10_005,
            f"{reversed_text[:900]} {benchmark_df.first().text} {reversed_text[2000:]}",
        ),
    }
    injected_df = documents(
        spark, [*bad_row_by_stage.values(), (10_003, reversed_text), *EDGE_CASE_ROWS]
    )
    current_df = with_conflicting_columns(
        docs.unionByName(injected_df, allowMissingColumns=True)
    )

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        previous_df = current_df
        current_df = materialize(stage(spark, current_df, medium_tables), name)
        dropped_rows = to_multiset(previous_df) - to_multiset(current_df)
        assert current_df.dtypes == previous_df.dtypes and not to_multiset(
            current_df
        ) - to_multiset(previous_df)
        assert (
            bad_row_by_stage[name][0] in {row[0] for row in dropped_rows}
            and dropped_rows.total() < 0.15 * previous_df.count()
        )
    encoded_df = (
        encode(spark, current_df, medium_tables).filter("lossless").select("doc_id")
    )
    assert to_multiset(encoded_df) == to_multiset(current_df.select("doc_id")) and (
        10_003,
    ) in to_multiset(encoded_df)


def test_empty_tables_produce_empty_output(spark, small_tables, tmp_path):
    table_names = "documents", "labels", "benchmark"
    for name, df in zip(table_names, read_tables(spark, small_tables, *table_names)):
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
