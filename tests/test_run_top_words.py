"""The blocking top-words process, ended by an interrupt as from a terminal."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
import time
from pathlib import Path

from tessera.plans.messages import decode_results, top_words_batch
from tessera.sources import log as mlog
from tessera.sources.tables import table_path

from .conftest import data_dir

WAIT_SECONDS = 300


def test_interrupt_ends_the_process_after_every_result_is_published(spark, tmp_dir):
    results, checkpoint = f"{tmp_dir}/results", f"{tmp_dir}/checkpoint"
    command = [sys.executable, "-m", "tessera.streaming.run_top_words", "--variant", "space", "--preview", "0",
               "--input", table_path(data_dir("odd"), "inbound_messages"), "--output", results,
               "--checkpoint", checkpoint]
    home = Path(__file__).resolve().parents[1]
    environment = {**os.environ, "PYTHONPATH": f"{home}{os.pathsep}{os.environ.get('PYTHONPATH', '')}"}
    runner = subprocess.Popen(command, env=environment, cwd=tmp_dir)
    try:
        deadline = time.monotonic() + WAIT_SECONDS
        while not list(Path(checkpoint).glob("commits/0")) and time.monotonic() < deadline:
            assert runner.poll() is None, "the process ended before it was interrupted"
            time.sleep(0.5)
        runner.send_signal(signal.SIGINT)
        assert runner.wait(WAIT_SECONDS) == 0
    finally:
        if runner.poll() is None:
            runner.kill()
    got = decode_results(mlog.read(spark, mlog.MessageLog("output-event", path=results))).select("key", "top_words")
    want = top_words_batch(spark, data_dir("odd"), "space")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert got.count() == want.count() > 0
