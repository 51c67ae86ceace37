"""Entry point for ``python -m effortmap`` and for ``spark-submit``."""

from effortmap.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
