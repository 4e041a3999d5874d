${merged}
