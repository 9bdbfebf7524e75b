"""Tests that the CLI tokenization jobs write output in the formats a trainer reads."""

import numpy as np
import pytest

from tests.llm.made_up import make_documents_df, generate_text
from wearwatch.llm.__main__ import main


def test_sequences_and_token_files_contain_all_documents(spark, tmp_path):
    make_documents_df(
        spark, [(n, generate_text(n, 200)) for n in range(20)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    folders = [str(tmp_path), f"{tmp_path}/out"]

    sequences = main(["sequences", *folders]).collect()
    assert sum(len(row.lengths) for row in sequences) == 20
    assert all(
        len(row.token_ids) == 4 * sum(row.lengths) <= 4 * 2048 for row in sequences
    )

    index = sorted(
        main(["token-files", *folders, "--files", f"{tmp_path}/files"]).collect()
    )
    token_ids = np.concatenate(
        [
            np.memmap(path, "<u2", "r")
            for path in sorted(tmp_path.glob("files/*.tokens"))
        ]
    )
    assert (
        np.flatnonzero(token_ids == 0).tolist()
        == [row.start + row.n_tokens - 1 for row in index]
        and len(index) == 20
    )


def test_token_files_command_requires_files_option():
    with pytest.raises(SystemExit):
        main(["token-files", "data", "out"])
