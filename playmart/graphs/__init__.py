"""Graph analytics on artists and listeners, based on shared names, play order and co-listening."""
