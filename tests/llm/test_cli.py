"""Tests for the corpus operator CLI. The email address is synthetic."""

from tests.llm.corpora import make_documents_df
from tests.support import rows_of
from wardsift.llm.cli import main
from wardsift.llm.tokens.store import TokenStore


def test_job_output_can_be_used_as_next_job_input(spark, tmp_path, plain_ids):
    raw_dir, clean_dir, store_dir = (
        str(tmp_path / name) for name in ("raw", "clean", "store")
    )
    make_documents_df(spark, [(1, "Write to a@example.org")]).write.parquet(
        f"{raw_dir}/documents.parquet"
    )
    main(["redact", raw_dir, f"{clean_dir}/documents.parquet"])
    main(["store-tokens", clean_dir, store_dir])

    tokens_df = TokenStore(spark, store_dir).tokens_at(
        spark.range(100).toDF("position")
    )
    assert rows_of(tokens_df) == list(enumerate(plain_ids("Write to <EMAIL>")))
