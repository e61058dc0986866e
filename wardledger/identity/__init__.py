"""Patient identity resolution: link registrations of the same person within and across hospitals."""
