"""Feature scaling, K-Means, segment naming and cluster diagnostics."""
