"""Column expressions shared by the jobs: text cleaning, masking, parsing and ratios.

Every function here returns a Spark ``Column`` built from built-in functions, so
the work stays inside the JVM and inside whole-stage code generation.
"""
