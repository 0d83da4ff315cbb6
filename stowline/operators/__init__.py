"""Generic DataFrame operators, independent of the self-storage domain and resistant to skew from hot keys."""
