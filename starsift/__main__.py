"""Entry point of ``python -m starsift``, and the application file for ``spark-submit``."""

from starsift.cli import main

if __name__ == "__main__":
    main()
