"""Run the corpus operators as ``python -m larder.llm``."""

from larder.llm.cli import main

if __name__ == "__main__":
    main()
