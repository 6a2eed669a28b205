"""DataFrame -> DataFrame operators over histories, segments, trips and layers."""
