"""Test each pipeline stage on synthetic cases, and check queries against their SQL equivalents."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from cardloom.llm import queries, sql
from cardloom.sources.scratch import materialize
from tests.llm.brute_force import validate_and_count_sequences
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import assert_same_rows, collect_records, values


def test_each_stage_processes_previous_stage_output(spark):
    boilerplate = generate_text(12, "banner")
    body = generate_text(300, "story")
    clean = {n: generate_text(40 + n, n) for n in range(10, 40)} | {
        40: generate_text(9000, "long")
    }
    dirty = {
        1: None,
        2: "too short",
        3: generate_text(60, 3).replace(" ", " | "),
        4: f"{boilerplate}\n{body}",
        5: f"{boilerplate}\n{body}",
        6: body.replace(" wb", "\nwb"),
        7: f"{boilerplate.upper()}!\n{generate_text(50, 7)}",
    }
    rows = [(n, text, ["a", "b", None][n % 3]) for n, text in (dirty | clean).items()]
    docs = documents(spark, [*rows, rows[-2]]).selectExpr(
        "*", "bigint(length(text)) as n_chars"
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], ""), name))
    _, filtered_df, line_deduped_df, near_deduped_df, mixed_df, packed_df = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    assert set(values(filtered_df, "doc_id")) == {4, 5, 6, 7, *clean}
    texts = dict(values(line_deduped_df, "doc_id", "text"))
    assert texts == {4: dirty[4], 6: dirty[6], 7: generate_text(50, 7)} | clean
    assert dict(values(line_deduped_df, "doc_id", "n_chars")) == {
        n: len(text) for n, text in texts.items()
    }
    assert values(near_deduped_df, "doc_id") == [4, 7, *clean]
    copies = Counter(values(mixed_df, "doc_id"))
    assert set(copies) <= {4, 7, *clean} and set(copies.values()) == {1, 2}
    pieces = collect_records(packed_df)
    assert Counter(piece["doc_id"] for piece in pieces if piece["piece"] == 0) == copies
    assert (
        validate_and_count_sequences(pieces, 2048)
        <= sum(piece["length"] for piece in pieces) / 2048 + 2
    )


def test_near_duplicates_with_edited_lines_leave_no_fragments(spark):
    rows = []
    for n in range(20):
        lines = [
            generate_text(num_words, f"{n}/{num_words}")
            for num_words in (12, 20, 30, 45, 60)
        ]
        edited_lines = [
            replace_random_words(line, changes, line)
            for line, changes in zip(lines, (1, 2, 0, 5, 0))
        ]
        rows += [(n, "\n".join(lines)), (100 + n, "\n".join(edited_lines))]
    docs = documents(spark, rows)
    stages = dict(corpus_pipeline.STAGES)
    docs = materialize(stages["quality_rules"](spark, docs, ""), "sound")
    assert docs.count() == len(rows)
    for name in ("line_dedup", "near_duplicates"):
        docs = materialize(stages[name](spark, docs, ""), name)
    assert values(docs, "doc_id", "text") == rows[::2]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_sequences_and_refuses_to_overwrite(spark, tmp_path):
    rows = [(n, generate_text(300, n), "web") for n in range(8)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    args = [str(tmp_path), str(tmp_path / "sequences")]
    corpus_pipeline.main(args)
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(args)
    sequences = collect_records(spark.read.parquet(args[1]))
    copies = Counter(doc_id for sequence in sequences for doc_id in sequence["doc_ids"])
    assert (set(copies), copies.total()) == (set(range(8)), 12)
    assert all(len(sequence["ids"]) <= 4 * 2048 for sequence in sequences)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS_SQL),
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["urls", "similar"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, sample), connection.sql(statement).to_arrow_table()
        )
