from __future__ import annotations

import json

import pytest

from tests.support import to_multiset, frame, write_test_dataset
from twinsite.llm.commands import main
from twinsite.llm.language import identify_languages, train_language_model
from twinsite.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from twinsite.llm.toxicity import score_toxicity, train_toxicity_model
from twinsite.llm.vocabularies import get_vocabulary_path


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, checks its exit code and parses its JSON output."""

    def run_command(name, *flags, exit_code=0, **options):
        arguments = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        assert main([name, *flags, *arguments], spark) == exit_code
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def docs(medium_tables):
    return f"{medium_tables}/documents.parquet"


def test_saved_language_model_matches_in_memory_model(spark, run, docs, tmp_path):
    model_path = tmp_path / "model.npz"
    docs_df = spark.read.parquet(docs)
    assert len(run("train-language", docs=docs, target=model_path)["languages"]) == 4
    run(
        "filter-language",
        "--report",
        docs=docs,
        model=model_path,
        target=tmp_path / "report",
    )
    expected_df = identify_languages(docs_df, train_language_model(docs_df))
    assert to_multiset(spark.read.parquet(str(tmp_path / "report"))) == to_multiset(
        expected_df
    )
    stats = run(
        "filter-language", docs=docs, model=model_path, target=tmp_path / "kept"
    )
    assert stats == {"rows": expected_df.filter("NOT rejected").count()}
    run(
        "filter-toxicity",
        docs=docs,
        model=model_path,
        target=tmp_path / "wrong",
        exit_code=2,
    )


def test_saved_toxicity_model_matches_in_memory_model(
    spark, run, docs, medium_tables, tmp_path
):
    model_path = tmp_path / "model.npz"
    labels_path = f"{medium_tables}/labels.parquet"
    docs_df = spark.read.parquet(docs)
    assert (
        run("train-toxicity", docs=docs, labels=labels_path, target=model_path)["terms"]
        > 0
    )
    run(
        "filter-toxicity",
        "--report",
        docs=docs,
        model=model_path,
        target=tmp_path / "report",
    )
    expected_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, spark.read.parquet(labels_path))
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "report"))) == to_multiset(
        expected_df
    )


def test_rejects_existing_target_and_missing_model(run, docs, tmp_path):
    run("deduplicate", docs=docs, target=tmp_path, exit_code=2)
    run(
        "filter-language",
        docs=docs,
        model=tmp_path / "absent",
        target=tmp_path / "kept",
        exit_code=2,
    )
    assert not list(tmp_path.iterdir())


def test_salvage_recovers_records_and_quarantines_corrupt_bytes(
    spark, run, small_tables, tmp_path
):
    pages_path = f"{small_tables}/pages.parquet"
    archives_dir = tmp_path / "archives"
    run(
        "write-archives",
        pages=pages_path,
        target=archives_dir,
        crawled_at="2025-06-13T10:00:00",
    )
    # Add a synthetic corrupt archive with no WARC records.
    (archives_dir / "junk.warc").write_bytes(b"no record here")
    stats = run("salvage-archives", archives=archives_dir, target=tmp_path / "records")
    assert stats == {
        "records": spark.read.parquet(pages_path).count(),
        "gaps": 1,
        "quarantined_bytes": 14,
    }


def test_commands_can_be_chained(spark, run, small_tables, tmp_path):
    docs_path = f"{small_tables}/documents.parquet"
    benchmark_path = f"{small_tables}/benchmark.parquet"
    deduped_path = tmp_path / "distinct"
    clean_path = tmp_path / "clean"
    deduped_count = run("deduplicate", docs=docs_path, target=deduped_path)["rows"]
    clean_count = run(
        "decontaminate", docs=deduped_path, benchmark=benchmark_path, target=clean_path
    )["rows"]
    assert spark.read.parquet(docs_path).count() > deduped_count > clean_count > 0
    piece_stats = run(
        "encode-pieces",
        docs=clean_path,
        tokenizer=get_vocabulary_path(PIECE_MODEL),
        target=tmp_path / "pieces",
    )
    token_stats = run(
        "store-tokens",
        docs=clean_path,
        tokenizer=get_vocabulary_path(WORD_TOKENIZER),
        end_id=1,
        target=tmp_path / "ids",
    )
    assert (
        piece_stats["rows"]
        == token_stats["rows"]
        == clean_count
        < token_stats["tokens"]
    )


def test_neighbour_license_and_preference_commands(spark, run, tmp_path):
    # All rows are synthetic.
    vectors_path = write_test_dataset(
        frame(spark, "vec_id bigint, embedding array<float>", [(1, [1.0]), (2, [2.0])]),
        tmp_path / "v",
    )
    files_path = write_test_dataset(
        frame(
            spark, "doc_id bigint, path string, text string", [(1, "a/b.py", "pass")]
        ),
        tmp_path / "f",
    )
    turn_rows = [
        (1, "chosen", 0, "assistant", "Yes."),
        (1, "rejected", 0, "assistant", "No."),
    ]
    turns_schema = "pair_id int, side string, turn int, role string, text string"
    turns_path = write_test_dataset(
        frame(spark, turns_schema, turn_rows), tmp_path / "t"
    )
    assert run(
        "find-neighbours",
        vectors=vectors_path,
        queries=vectors_path,
        target=tmp_path / "nearest",
    ) == {"rows": 2}
    assert run("scan-licenses", files=files_path, target=tmp_path / "licenses") == {
        "rows": 1
    }
    assert run("format-preferences", turns=turns_path, target=tmp_path / "pairs") == {
        "rows": 1
    }
