"""Entry point for ``python -m rosterwire`` and for ``spark-submit``."""

from rosterwire.cli import main

if __name__ == "__main__":
    main()
