"""Entity resolution: identify records that refer to the same facility, person or tenancy."""
