"""Test the pipeline end to end, and every query and stage on empty tables."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from showtide.concurrency import run_concurrently
from showtide.llm import queries
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, generate_text
from tests.support.comparison import to_tuples

QUERY_COLUMNS = {
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.deduplicated_lines: "doc_id bigint, text string",
    queries.piece_round_trips: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.license_findings: "doc_id bigint, licenses array<string>",
    queries.benchmark_leaks: "doc_id bigint, contaminated boolean",
    queries.repeated_substrings: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.token_lengths: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.replaced_pii: "doc_id bigint, text string",
}


def write_tables(data_dir: Path, rows: list[tuple], benchmark_items: list[str]) -> str:
    def write_parquet(
        name: str,
        id_col: str,
        text_col: str,
        pairs: list[tuple],
        **null_columns: pa.DataType,
    ) -> None:
        columns = {
            id_col: pa.array([row_id for row_id, _ in pairs], "int64"),
            text_col: pa.array([text for _, text in pairs], "str"),
        }
        columns |= {
            column: pa.nulls(len(pairs), dtype)
            for column, dtype in null_columns.items()
        }
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")

    write_parquet(
        "documents",
        "doc_id",
        "text",
        rows,
        lang=pa.string(),
        n_chars=pa.int64(),
        row=pa.int32(),
        kept=pa.string(),
    )
    write_parquet("benchmark", "item_id", "text", list(enumerate(benchmark_items)))
    write_parquet("pages", "page_id", "url", [], html=pa.string())
    return str(data_dir)


def test_pipeline_filters_deduplicates_and_tokenizes_documents(spark, tmp_path):
    clean = [
        f"{generate_text(seed, 80)}\n{generate_text(-seed, 80)}"
        for seed in range(1, 21)
    ]
    footer = generate_text("footer", 30)
    benchmark_item = generate_text("item", 25)
    expected_texts = dict(enumerate([*clean[:18], f"{clean[18]}\n{footer}", clean[19]]))
    texts = [
        *clean[:18],
        expected_texts[18],
        f"{clean[19]}\n{replace_random_words(footer, 0, 1)}",
    ]

    # Add synthetic low-quality text, an exact duplicate, a duplicate differing only in whitespace and a benchmark leak.
    texts += [
        generate_text("junk", 90).replace(" ", "### "),
        clean[0],
        clean[1].replace(" ", "\t"),
    ]
    texts.append(f"{generate_text('leak', 90)} {benchmark_item}")
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    encoded_df = corpus_pipeline.run(
        spark,
        write_tables(tmp_path, [*rows, rows[2], (None, clean[3])], [benchmark_item]),
    )

    tokenizer = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    expected_rows = [
        (doc_id, tokenizer.encode(text, add_eos=True), text)
        for doc_id, text in expected_texts.items()
    ]
    assert sorted(to_tuples(encoded_df, "doc_id", "ids", "decoded")) == expected_rows


def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path, [], [])
    docs_df = queries.read_table(spark, data_dir, "documents")
    jobs = [partial(query, spark, data_dir) for query in QUERY_COLUMNS]
    jobs += [
        partial(stage, spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    results = run_concurrently(spark, *jobs)
    assert not any(run_concurrently(spark, *(df.collect for df in results)))
    for df, expected_schema in zip(results, QUERY_COLUMNS.values()):
        assert ", ".join(map(" ".join, df.dtypes)).startswith(expected_schema)
    assert all(df.dtypes == docs_df.dtypes for df in results[len(QUERY_COLUMNS) : -1])
