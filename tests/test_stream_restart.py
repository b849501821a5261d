"""A stream that stops after writing a batch, but before committing it, repeats the batch without a trace."""

from pathlib import Path

import pytest

from homesift.streaming import jobs


@pytest.mark.parametrize("job", [jobs.stream_extract_pages, jobs.stream_yield_alerts, jobs.stream_site_yields])
def test_repeated_batch(spark, data_dir, tmp_path, job):
    def run():
        return sorted(map(str, job(spark, f"{data_dir}/sf0.001", str(tmp_path)).collect()))

    first = run()
    commits = [p for p in Path(tmp_path, "checkpoint/commits").iterdir() if p.name.isdigit()]
    last = max(commits, key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert first and run() == first
    assert last.exists()  # the batch was repeated
