"""Run a job with ``python -m plantdesk``, or by passing this file to ``spark-submit``."""

from plantdesk.cli.main import main

if __name__ == "__main__":
    main()
