"""Command line of the report job.

    python -m slipwise --input s3a://bucket/exports --output s3a://bucket/reports \
        --parameters '{"investigationClientIdt":"5"}' --file-name client-5.txt

Exit status 0 on success; 2 for invalid parameters; 3 when the client has no
slips; 4 when an export is missing; 5 when ``--strict`` finds unsafe data.
"""

from __future__ import annotations

import argparse
import logging
import sys

from slipwise.operators.selection import NoTransactionsError
from slipwise.plans.job import DEFAULT_FILE_NAME, InvalidParametersError, UnsafeExportError, run
from slipwise.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="slipwise", description="Build and publish the betting regulatory report.")
    parser.add_argument("--input", required=True, help="folder (any Hadoop URI) holding the exports")
    parser.add_argument("--output", required=True, help="folder to publish the report into")
    parser.add_argument("--parameters", default="{}", help="raw parameter text: {} or {\"investigationClientIdt\": \"id\"}")
    parser.add_argument("--file-name", default=DEFAULT_FILE_NAME, help="name of the published report file")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "orc"], help="format of the exports")
    parser.add_argument("--double", action="store_true", help="compute in double precision instead of exact decimals")
    parser.add_argument("--strict", action="store_true", help="refuse to publish when client text or ids are unsafe")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(master=args.master)
    try:
        result = run(
            spark, args.input, args.output, args.parameters, args.file_name, args.format, exact=not args.double, strict=args.strict
        )
    except InvalidParametersError as exc:
        logging.error("%s", exc)
        return 2
    except NoTransactionsError as exc:
        logging.error("%s", exc)
        return 3
    except FileNotFoundError as exc:
        logging.error("%s", exc)
        return 4
    except UnsafeExportError as exc:
        logging.error("%s", exc)
        return 5
    logging.info("published %d lines (%s report) as %s", result.line_count, result.mode, result.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
