"""Run a report from the command line.

    spark-submit reelstats/report_command.py movie /data/input /data/reports/movie

The report is movie, genre, gender or age.  The input folder holds the raw
files (movies*, users*, ratings*); an earlier report in the output folder is
replaced.  The exit status is 0 on success and 1 on any failure.
"""

from __future__ import annotations

import sys
import traceback
from collections.abc import Sequence

from reelstats.plans import jobs
from reelstats.session import build_session

REPORTS = {
    "movie": jobs.movie_report_job,
    "genre": jobs.genre_report_job,
    "gender": jobs.gender_report_job,
    "age": jobs.age_report_job,
}


def main(arguments: Sequence[str]) -> int:
    """Write the report that the three arguments ask for and return the exit status."""
    if len(arguments) != 3 or arguments[0] not in REPORTS:
        print(f"usage: report_command.py {{{','.join(REPORTS)}}} INPUT_FOLDER OUTPUT_FOLDER", file=sys.stderr)
        return 1
    report, source, target = arguments
    try:
        REPORTS[report](build_session(), source, target)
    except Exception:
        traceback.print_exc()
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
