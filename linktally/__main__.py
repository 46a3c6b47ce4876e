"""Entry point for `python -m linktally` and for spark-submit."""

from linktally.cli import main

if __name__ == "__main__":
    main()
