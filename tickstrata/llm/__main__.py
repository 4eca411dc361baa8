"""Entry point for ``python -m tickstrata.llm``."""

from tickstrata.llm.cli import main

if __name__ == "__main__":
    main()
