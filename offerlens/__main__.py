"""CLI entry point. Run ``python -m offerlens`` or pass this file to ``spark-submit``."""

from offerlens.cli import main

if __name__ == "__main__":
    main()
