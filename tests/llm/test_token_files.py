import numpy as np
import pytest

from autolot.llm import token_files


def brute_force(ids, separator):
    out, first = [], 0
    for i, t in enumerate(ids):
        if t == separator:
            out.append((len(out), first, i - first, True))
            first = i + 1
    return out + ([(len(out), first, len(ids) - first, False)] if first < len(ids) else [])


@pytest.mark.parametrize("width,block", [(2, 7), (4, 64), (2, 1 << 20)])
def test_documents_across_block_edges(spark, tmp_path, width, block):
    rng = np.random.default_rng(width * block)
    separator = 513  # its bytes also appear across neighbouring tokens
    files = {"a": rng.choice([513, 258, 2, 1, 256], 3000), "b": np.full(50, 1), "c": np.full(20, 513), "d": np.array([], int), "e": np.append(np.ones(500), 513),
             "f": np.append([513], np.ones(64))}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(ids.astype(f"<u{width}").tobytes())
    rows = token_files.document_lengths(spark, str(tmp_path), separator, width, block).collect()
    for name, ids in files.items():
        assert sorted(tuple(r)[1:] for r in rows if r.file.endswith(f"/{name}")) == brute_force(ids.tolist(), separator)


def test_no_documents(spark, tmp_path):
    (tmp_path / "empty").write_bytes(b"")
    assert token_files.document_lengths(spark, str(tmp_path), 0).count() == 0
