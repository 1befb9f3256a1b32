-- uses: weekly, classes
SELECT weekly.*, class_rank FROM weekly JOIN classes ON vhi >= low AND vhi < high
