"""Entry point for `python -m castline` and `spark-submit`."""

from castline.cli import main

if __name__ == "__main__":
    main()
