"""Entry point for the corpus query CLI: ``python -m musterkit.llm``."""

from musterkit.llm.cli import main

if __name__ == "__main__":
    main()
