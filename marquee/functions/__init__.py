"""Reusable column expressions (JVM-side, so they stay inside whole-stage codegen)."""
