"""Entry point for `python -m funnelworks` and spark-submit."""

from funnelworks.cli import main

if __name__ == "__main__":
    main()
