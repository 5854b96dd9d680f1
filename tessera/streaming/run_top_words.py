"""Run the top-words stream as a blocking process; Ctrl-C stops it gracefully.

Example::

    python -m tessera.streaming.run_top_words \\
        --brokers broker:9092 --input input-event --output output-event \\
        --group top-words --variant space --checkpoint hdfs:///chk/top-words
"""

from __future__ import annotations

import argparse
import signal
import threading

from ..session import build_session
from ..sources.log import MessageLog
from .jobs import start_top_words
from .sinks import stop_gracefully


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--brokers", help="Kafka bootstrap servers; omit to use file logs")
    p.add_argument("--input", default="input-event", help="input topic, or input folder")
    p.add_argument("--output", default="output-event", help="output topic, or output folder")
    p.add_argument("--rejects", help="folder for records with invalid UTF-8")
    p.add_argument("--group", help="consumer group id")
    p.add_argument("--starting", default="latest", help="startingOffsets for a new checkpoint")
    p.add_argument("--variant", choices=["whitespace", "space"], default="whitespace")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="1 second")
    p.add_argument("--preview", type=int, default=10, help="rows shown per batch (0: none)")
    p.add_argument("--min-partitions", type=int, help="split Kafka offset ranges over this many tasks")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session(app_name=f"top-words-{args.variant}")
    if args.brokers:
        source = MessageLog(topic=args.input, bootstrap_servers=args.brokers)
        output = MessageLog(topic=args.output, bootstrap_servers=args.brokers)
        starting = args.starting
    else:
        source = args.input
        output = MessageLog(topic="output-event", path=args.output)
        starting = "earliest"
    query = start_top_words(spark, source, output, args.checkpoint, variant=args.variant,
                            rejects=args.rejects, preview_rows=args.preview or None,
                            trigger=args.trigger, starting=starting, group_id=args.group,
                            min_partitions=args.min_partitions)
    stop = threading.Event()
    signal.signal(signal.SIGTERM, lambda *_: stop.set())
    try:
        while query.isActive and not stop.wait(1.0):
            pass
    except KeyboardInterrupt:
        pass
    finally:
        stop_gracefully(query)
        spark.stop()


if __name__ == "__main__":
    main()
