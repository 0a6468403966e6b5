"""Jobs: entry points that read inputs or stored tables, apply the operators, and publish the results."""
