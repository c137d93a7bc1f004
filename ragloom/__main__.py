"""Entry point for ``python -m ragloom`` and ``spark-submit``."""

from ragloom.cli import main

if __name__ == "__main__":
    main()
