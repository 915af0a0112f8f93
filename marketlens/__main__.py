"""Entry point for `python -m marketlens` and `spark-submit marketlens/__main__.py`."""

from marketlens.cli import main

if __name__ == "__main__":
    main()
