"""One day's Silver job as a command: ``spark-submit railcast/daily.py line_status 2024-03-31 OBJECTS SILVER``."""

from __future__ import annotations

import argparse

from railcast.plans import silver
from railcast.session import build_session
from railcast.sources.objects import parse_date

JOBS = {"line_status": silver.run_silver_line_status, "weather": silver.run_silver_weather_hourly}


def day(text: str) -> str:
    """The date, checked: a malformed one ends the command before Spark starts."""
    return parse_date(text).isoformat()


def main(arguments: list[str] | None = None) -> int:
    """Replaces the date's partition and prints the number of rows written."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("date", type=day, help="YYYY-MM-DD")
    parser.add_argument("objects", help="Parquet table of landed objects")
    parser.add_argument("silver", help="folder of the Silver table")
    options = parser.parse_args(arguments)
    rows = JOBS[options.job](build_session(f"silver-{options.job}"), options.objects, options.date, options.silver)
    print(f"{options.job} {options.date}: {rows} rows")
    return rows


if __name__ == "__main__":
    main()
