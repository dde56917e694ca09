"""Entry point for ``python -m tableferry`` and ``spark-submit``."""

import logging
import sys

from tableferry.cli import main


def run() -> None:
    """Configure logging and run the job named on the command line."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)
    sys.exit(main())


if __name__ == "__main__":
    run()
