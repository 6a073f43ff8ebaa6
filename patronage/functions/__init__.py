"""Column expressions. They are all native, so rows never leave the JVM."""
