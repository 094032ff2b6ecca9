"""Net the transfers in XML leg files, using JSON account maps, and write what remains as XML."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from ledgerfold.errors import AuditFailedError, InvalidInputError
from ledgerfold.jobs.files import run_netting_job
from ledgerfold.schemas import DEFAULT_DEPTH
from ledgerfold.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and print its report as JSON. Return 1 if no input loads, or if validation or the audit fails."""
    parser = argparse.ArgumentParser(prog="ledgerfold", description=__doc__)
    parser.add_argument(
        "--transfers", required=True, help="an .xml file, or a folder or glob of them"
    )
    parser.add_argument(
        "--accounts", required=True, help="a .json file, or a folder or glob of them"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to publish the result in"
    )
    parser.add_argument(
        "--pedantic",
        action="store_true",
        help="stop at any faulty input or changed balance",
    )
    parser.add_argument(
        "--depth",
        type=int,
        default=DEFAULT_DEPTH,
        help="the most accounts in a cycle that is drained",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerfold").setLevel(logging.INFO)
    try:
        report = run_netting_job(
            SparkSession.getActiveSession() or build_session(), **vars(args)
        )
    except (InvalidInputError, AuditFailedError) as error:
        print(f"ledgerfold: {error}", file=sys.stderr)
        return 1
    print(json.dumps(asdict(report)))
    return 0
