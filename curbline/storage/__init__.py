"""Storage for scratch tables and atomically published results."""
