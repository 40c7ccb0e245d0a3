"""Entry point for ``python -m keytide.llm``."""

from keytide.llm.cli import main

if __name__ == "__main__":
    main()
