"""Stage-level and end-to-end tests for the corpus pipeline."""

import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm import jobs, mixing
from marketlake.llm.__main__ import main
from marketlake.llm.training_order import read_in_training_order
from tests.landing import values
from tests.llm.corpus import EDGE_CASE_ROWS

STAGES = dict(corpus_pipeline.STAGES)


def ids(df) -> set[int]:
    return {doc_id for (doc_id,) in values(df, "doc_id")}


def test_each_stage_consumes_previous_stage_output(
    spark, small_dir, tokenizer_file, tmp_path
):
    stored = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    docs = jobs.read_table(spark, small_dir, "documents")
    non_toxic, deduped, clean, mixed = (
        spark.read.parquet(str(tmp_path / name)) for name in list(STAGES)[:-1]
    )
    assert (
        non_toxic.dtypes
        == deduped.dtypes
        == clean.dtypes
        == mixed.dtypes
        == docs.dtypes
    )

    assert (
        ids(non_toxic)
        == ids(jobs.grade_toxicity(spark, small_dir).filter("NOT toxic"))
        < ids(docs)
    )
    representatives = jobs.simhash.group_near_duplicates(non_toxic).filter(
        "doc_id = component_id"
    )
    assert ids(deduped) == ids(representatives) < ids(non_toxic)
    assert (
        ids(clean)
        == ids(deduped)
        - ids(jobs.find_benchmark_leaks(spark, small_dir).filter("contaminated"))
        < ids(deduped)
    )
    assert values(clean) == values(docs.join(clean, "doc_id", "left_semi"))

    word_count = F.sum(F.regexp_count("text", F.lit(r"\S+")))
    assert mixed.agg(word_count).first()[0] == pytest.approx(
        1.5 * clean.agg(word_count).first()[0], abs=10
    )
    assert (
        ids(mixed) <= ids(clean) and mixed.filter("n_chars <> length(text)").isEmpty()
    )
    assert values(stored, "doc_id") == values(mixed, "doc_id")
    token_spans = values(stored, "start", "n_tokens")
    assert [start for start, _ in token_spans] == [
        0,
        *(start + count for start, count in token_spans[:-1]),
    ]

    tokenizer = Tokenizer.from_file(tokenizer_file)
    planned = values(
        mixing.build_mixed_rows(clean, jobs.plan_weighted_mix(clean)),
        *mixing.POSITION_COLUMNS,
        "row.text",
    )
    ordered = read_in_training_order(
        spark, f"{tmp_path}/tokens", f"{tmp_path}/order", range(planned[-1][0] + 1)
    )
    assert [row.ids for row in ordered.collect()] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, jobs.EOS_TOKEN_ID]
        for *_, text in planned
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, small_dir, odd_docs, no_docs, name
):
    result = STAGES[name](spark, odd_docs, small_dir)
    assert name == "token_ids" or result.dtypes == odd_docs.dtypes
    dropped_ids = {"near_duplicates": {2, 3}, "mixing": {1, 2, 3}}.get(name, set())
    assert {row.doc_id for row in result.collect()} == {
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    } - dropped_ids
    assert STAGES[name](spark, no_docs, small_dir).collect() == []


def test_empty_tables_produce_empty_training_set(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        jobs.read_table(spark, small_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        jobs.scan_secrets,
        jobs.classify_quality,
        jobs.grade_toxicity,
        jobs.identify_languages,
        jobs.count_document_tokens,
        jobs.find_benchmark_leaks,
    ],
)
def test_per_document_job_uses_single_pruned_scan_without_shuffle(
    spark, small_dir, capsys, job
):
    job(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("from_text(") == 1
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]


def test_non_orderable_columns_pass_through(spark, small_dir, odd_docs):
    docs = odd_docs.filter("doc_id = 7").withColumn(
        "tags", F.create_map(F.lit("kind"), F.lit("web"))
    )
    for name in ("near_duplicates", "mixing"):
        assert {
            row.tags["kind"] for row in STAGES[name](spark, docs, small_dir).collect()
        } == {"web"}


def test_jobs_tolerate_invalid_utf8(spark, small_dir, tmp_path):
    # Append a synthetic invalid UTF-8 sequence to each text.
    invalid_text = F.concat("text", F.unhex(F.lit("C320FFE2")).cast("string"))
    jobs.read_table(spark, small_dir, "documents").withColumn(
        "text", invalid_text
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{small_dir}/{table}.parquet")
    expected = jobs.read_table(spark, small_dir, "documents").count()
    excluded_jobs = {
        jobs.find_nearest_neighbours,
        jobs.mine_negatives,
        jobs.pack_sequences,
        jobs.list_packed_pieces,
    }
    for job in set(jobs.JOBS) - excluded_jobs:
        assert len(job(spark, str(tmp_path)).collect()) == expected
    assert (
        jobs.list_packed_pieces(spark, str(tmp_path)).filter("piece = 0").count()
        == expected
    )


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(["scan_secrets", small_dir, "--output", str(tmp_path / "found")])
    assert values(spark.read.parquet(str(tmp_path / "found"))) == values(
        jobs.scan_secrets(spark, small_dir)
    )
