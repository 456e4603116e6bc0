"""Tests for task helpers: rebatching by size and atomic writes across failures and retries."""

from types import SimpleNamespace

import pyarrow as pa
import pytest

from cohortmill.llm import files
from cohortmill.llm.tasks import rebatch_by_bytes


def test_rebatch_preserves_row_order_and_splits_at_byte_threshold():
    batches = [["a" * 5, None], [], ["b" * 50, "c", "d" * 8, "e"]]
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    actual = [
        batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, "text", 10)
    ]
    assert actual == [["a" * 5, None, "b" * 50], ["c", "d" * 8], ["e"]]


def test_task_retries_leave_one_complete_file(tmp_path, monkeypatch):
    monkeypatch.setattr(
        files.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 7)
    )

    def run_attempt(content, should_fail=False):
        with files.task_file(f"file:{tmp_path}", ".bin") as (_, stream):
            stream.write(content)
            if should_fail:
                raise InterruptedError

    run_attempt(b"first")
    run_attempt(b"second")
    with pytest.raises(InterruptedError):
        run_attempt(b"thi", should_fail=True)
    actual = {file.name: file.read_bytes() for file in tmp_path.iterdir()}
    assert actual == {"part-00000007.bin": b"second"}
