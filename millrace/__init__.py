"""Load JSON messages from topics and subscriptions into warehouse tables with Spark."""

__version__ = "0.1.0"
