"""Structured Streaming versions of the balance-changing jobs and the hourly load monitor."""

__all__ = []
