"""Structured Streaming: message sources, the micro-batch fan-out and bounded runs."""
