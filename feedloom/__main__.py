"""Entry point: run `python -m feedloom` or pass this file to `spark-submit`."""

from feedloom.cli import main

if __name__ == "__main__":
    main()
