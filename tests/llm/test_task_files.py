"""File writes must be atomic, even when a task fails or runs twice."""

import pytest

from clickledger.llm.task_files import create_file


def read_visible_files(directory) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in directory.glob("[!_.]*")}


def test_failed_task_leaves_no_visible_file_until_retry_commits(tmp_path):
    with pytest.raises(MemoryError), create_file(tmp_path.as_uri(), "part") as file:
        file.write(b"half")
        raise MemoryError
    assert read_visible_files(tmp_path) == {}
    with create_file(tmp_path.as_uri(), "part") as file:
        file.write(b"whole")
    assert read_visible_files(tmp_path) == {"part": b"whole"}


def test_concurrent_attempts_do_not_interleave_writes(tmp_path):
    with create_file(tmp_path.as_uri(), "part") as slow_attempt:
        slow_attempt.write(b"who")
        with create_file(tmp_path.as_uri(), "part") as fast_attempt:
            fast_attempt.write(b"whole")
        assert read_visible_files(tmp_path) == {"part": b"whole"}
        slow_attempt.write(b"le")
    assert read_visible_files(tmp_path) == {"part": b"whole"}
