"""Tests for running a corpus job by name from the command line."""

from __future__ import annotations

from shoptrail.llm.__main__ import main
from tests.llm import corpus


def test_job_writes_result_to_new_output_directory(spark, tmp_path):
    docs = corpus.documents(spark, [(2, None), (1, " "), (3, "A b"), (4, "a\tB")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "near_duplicates",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path / "groups"),
        ]
    )
    (shingle_hash,) = spark.sql(
        "SELECT lower(lpad(hex(xxhash64('a b')), 16, '0'))"
    ).first()
    expected = [
        (1, "0" * 16, 1),
        (2, "0" * 16, 1),
        (3, shingle_hash, 3),
        (4, shingle_hash, 3),
    ]
    assert sorted(spark.read.parquet(str(tmp_path / "groups")).collect()) == expected
