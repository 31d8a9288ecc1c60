"""Command line: ``python -m eventlens <job> <tables folder> <output folder>``.

``python -m eventlens load <raw text folder> <tables folder>`` makes those tables from raw text files first.
"""

from __future__ import annotations

import sys

from eventlens.outputs import JOBS
from eventlens.session import build_session
from eventlens.sources.raw import load_sources


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in ("load", *JOBS):
        print("usage: python -m eventlens load <raw text folder> <tables folder>", file=sys.stderr)
        print(f"       python -m eventlens <{'|'.join(JOBS)}> <tables folder> <output folder>", file=sys.stderr)
        return 2
    spark = build_session(f"eventlens-{argv[0]}")
    if argv[0] == "load":
        load_sources(spark, argv[1], argv[2]).show(truncate=False)
    else:
        JOBS[argv[0]](spark, argv[1], argv[2])
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
