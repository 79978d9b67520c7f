"""Entry point for ``python -m halocline`` and ``spark-submit``."""

from halocline.cli import main

if __name__ == "__main__":
    main()
