"""Runnable jobs (``jobs``), the five-stage refresh (``layers``), shared run
context (``context``) and reference SQL used by the tests (``oracles``)."""
