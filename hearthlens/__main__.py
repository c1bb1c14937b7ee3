"""Entry point for ``python -m hearthlens`` and for ``spark-submit``."""

from hearthlens.cli import main

if __name__ == "__main__":
    main()
