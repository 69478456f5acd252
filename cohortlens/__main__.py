"""Command line: run one job on a data folder and store its result as Parquet.

    python -m cohortlens <job> <data folder> <output folder>
    python -m cohortlens --list
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from cohortlens.plans.registry import JOBS


def main(argv: list[str]) -> int:
    if len(argv) == 1 and argv[0] == "--list":
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__)
        return 2
    job, data, out = argv
    spark = SparkSession.builder.appName(f"cohortlens-{job}").getOrCreate()
    JOBS[job](spark, data).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
