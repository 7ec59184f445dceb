"""Run a corpus query from the command line."""

from tillstar.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
