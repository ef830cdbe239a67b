"""Entry point for ``python -m fleetspark`` and for ``spark-submit``."""

from fleetspark.cli import main

if __name__ == "__main__":
    main()
