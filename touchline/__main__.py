"""Command-line entry point that delegates to ``touchline.cli``."""

from touchline.cli import main

if __name__ == "__main__":
    main()
