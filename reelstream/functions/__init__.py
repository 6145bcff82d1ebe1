"""Column expressions used across the jobs; all run inside the JVM except ``norm_tag``."""
