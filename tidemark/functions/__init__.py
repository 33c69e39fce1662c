"""Column expressions: time arithmetic, strict integer text, JSON and text helpers.

Every function returns a native Spark ``Column`` so it stays inside
whole-stage code generation.
"""
