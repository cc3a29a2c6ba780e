"""Entry point for ``python -m curbline`` and ``spark-submit``."""

from curbline.cli import main

if __name__ == "__main__":
    main()
