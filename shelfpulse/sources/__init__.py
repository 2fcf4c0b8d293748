"""Input readers, output writers and tables persisted between runs."""
