"""The wide account attributes table and the intermediate tables it is built from."""
