"""Run a job: ``python -m cardloom --help``, or pass this file to ``spark-submit``."""

from cardloom.cli import main

if __name__ == "__main__":
    main()
