"""Declarative event contract: message fields and the reason code for each violation."""
