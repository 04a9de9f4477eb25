"""Reports on job input and output paths and the files they contain, based on job settings and a file listing."""
