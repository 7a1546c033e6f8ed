"""Structured Streaming jobs: each keeps its progress in a checkpoint, and
every micro-batch write can be repeated safely, so a restart neither loses
nor doubles anything."""
